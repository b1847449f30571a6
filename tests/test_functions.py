"""Edge-case tests for column expressions."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from starforge.functions import dates, delimited, lists, numbers, text
from starforge.functions.quoting import identifier, literal

MAX_BIGINT = 2**63 - 1


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a function on a column whose name requires quoting."""

    def evaluate(function, values, dtype="string"):
        df = spark.createDataFrame([(value,) for value in values], f"`a.b c` {dtype}")
        return [row[0] for row in df.select(function("a.b c")).collect()]

    return evaluate


# Input text, then the expected to_number, to_truncated_number, to_whole_number and is_integer.
NUMBER_PARSING_CASES = [
    ("11", 11.0, 11, 11, True),
    (" +04 ", 4.0, 4, 4, True),
    ("11.0", 11.0, 11, 11, False),
    (" 11. ", 11.0, 11, 11, False),
    ("11.7", 11.7, 11, None, False),
    ("-11.7", -11.7, -11, None, False),
    ("-.5", -0.5, 0, None, False),
    (".0", 0.0, 0, 0, False),
    ("1.1E1", 11.0, 11, 11, False),
    ("15e-1", 1.5, 1, None, False),
    ("1e19", 1e19, None, None, False),
    ("1e-99999999", 0.0, 0, 0, False),
    (str(MAX_BIGINT), float(MAX_BIGINT), MAX_BIGINT, MAX_BIGINT, True),
    (f"{MAX_BIGINT - 1}.0", float(MAX_BIGINT), MAX_BIGINT - 1, MAX_BIGINT - 1, False),
    (f"{MAX_BIGINT - 1}.5", float(MAX_BIGINT), MAX_BIGINT - 1, None, False),
    (str(MAX_BIGINT + 1), float(MAX_BIGINT), None, None, False),
    *[
        (invalid_value, None, None, None, False)
        for invalid_value in [
            "XX",
            "2F",
            "1d",
            "12,5",
            "",
            " ",
            ".",
            "-",
            "1e",
            "11\n",
            "\t1",
            "NaN",
            "٣",
        ]
    ],
    (None, None, None, None, False),
]


@pytest.mark.parametrize(
    "position, function",
    [
        (0, numbers.to_number),
        (1, numbers.to_truncated_number),
        (2, numbers.to_whole_number),
        (3, numbers.is_integer),
    ],
)
def test_parses_numbers_from_strings(apply, position, function):
    texts, *expected = zip(*NUMBER_PARSING_CASES)
    assert dict(zip(texts, apply(function, texts))) == dict(
        zip(texts, expected[position])
    )


def test_invalid_numbers_fall_back_to_default(apply):
    results = apply(
        lambda name: numbers.to_truncated_number(name, 0), ["11.7", "XX", "1e30", None]
    )
    assert results == [11, 0, 0, 0]


def test_strict_whole_number_returns_null_for_non_numeric_input(apply):
    assert apply(numbers.to_whole_number_or_fail, ["11.0", "2F", None]) == [
        11,
        None,
        None,
    ]


@pytest.mark.parametrize("value", ["11.7", "1e30"])
def test_strict_whole_number_raises_on_fraction_or_overflow(apply, value):
    with pytest.raises(PySparkException, match=f"not a whole number: {value}"):
        apply(numbers.to_whole_number_or_fail, [value])


def test_safe_ratio_and_sum_non_null_handle_zeros_and_nulls(spark):
    pairs = [(6.0, 3), (1.0, 0), (None, 0), (1.0, None), (None, None)]
    df = spark.createDataFrame(pairs, "a double, b bigint")
    results = df.select(
        numbers.safe_ratio("a", "b"), numbers.sum_non_null(["a", "b"])
    ).collect()
    assert results == [(2.0, 9.0), (0.0, 1.0), (0.0, 0.0), (None, 1.0), (None, None)]


def test_to_date_parses_only_valid_months_and_dates(apply):
    valid = {"2020-02": date(2020, 2, 1), "2020-02-29": date(2020, 2, 29)}
    invalid = [
        "2021-02-29",
        "2020-13",
        "2020",
        "2020-1",
        " 2020-01",
        "2020-01-01 10:00",
        "",
        None,
    ]
    assert apply(dates.to_date, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_strict_date_raises_on_invalid_input_but_allows_null(apply):
    assert apply(dates.to_date_or_fail, [None]) == [None]
    with pytest.raises(PySparkException, match="not a readable date: 03/2020"):
        apply(dates.to_date_or_fail, ["03/2020"])


def test_date_parsing_uses_first_matching_format(apply, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})

    def parse_date(name):
        formats = [
            "MM/dd/yyyy",
            "dd/MM/yyyy",
            "MM/yyyy",
            "dd MMM yyyy",
            "yyyy-MM-dd'T'HH:mm:ss",
        ]
        return dates.parse_first_matching_format(name, formats)

    texts = [
        "01/07/2021",
        "28/07/2021",
        "07/2021",
        "01 Sep 2021",
        "2021-12-31T23:59:59",
    ]
    month_days = [(1, 7), (7, 28), (7, 1), (9, 1), (12, 31)]
    assert apply(parse_date, [*texts, None]) == [
        *enumerate(date(2021, *month_day) for month_day in month_days),
        None,
    ]
    for invalid_date in ("30/02/2021", " 07/2021"):
        with pytest.raises(
            PySparkException, match=f"not a readable date: {invalid_date}"
        ):
            apply(parse_date, [invalid_date])


def test_month_index_is_continuous_across_years(apply):
    def next_month(name):
        return dates.format_month_index(dates.to_month_index(dates.to_date(name)) + 1)

    assert apply(next_month, ["2020-12-31", "0099-01"]) == ["2021-01", "0099-02"]


@pytest.mark.parametrize("width", [2, 4])
def test_zero_pad_matches_python_zfill(apply, width):
    codes = ["1", "2A", "971", "", "-", "+5", " ", "é", "12345"]
    padded = apply(lambda name: text.zero_pad(name, width), [*codes, None])
    assert padded == [*[code.zfill(width) for code in codes], None]


def test_zero_pad_accepts_numeric_columns(apply):
    assert apply(lambda name: text.zero_pad(name, 2), [1, 971], "bigint") == [
        "01",
        "971",
    ]


def test_map_codes_requires_exact_label_match(apply):
    def encode_label(name):
        return text.map_codes(name, {"Electricité": 100, "Gaz": 200}, -1)

    labels = ["Electricité", "Gaz", "Electricite", "gaz", None]
    assert apply(encode_label, labels) == [100, 200, -1, -1, -1]


def test_spelling_normalization_preserves_accents_and_tabs(apply):
    assert apply(text.fold_spelling, ["  RÉSEAU   Un ", "a\tB"]) == [
        "réseau un",
        "a\tb",
    ]


def test_joins_splits_and_formats_arrays(apply):
    values = [["A, b", None, " a "], ["it's"], [], None]
    dtype = "array<string>"
    assert apply(lists.join_entries, values, dtype) == ["A, b,  a ", "it's", "", ""]
    assert apply(lists.split_entries, values, dtype) == [["a", "b"], ["it's"], [], []]
    expected_texts = ["['A, b', None, ' a ']", "['it's']", "[]", None]
    assert apply(lists.list_as_text, values, dtype) == expected_texts


def test_split_fields_handles_very_long_quoted_field(apply):
    field = 'x"";' * 50_000
    assert apply(delimited.split_fields, [f'a;"{field}";']) == [
        ["a", 'x";' * 50_000, ""]
    ]


def test_malformed_quotes_do_not_escape_delimiters(apply):
    records = ['5" pipe;b', '"open;b', '"a"x;b"']
    assert apply(delimited.split_fields, records) == [
        record.split(";") for record in records
    ]


def test_header_names_strips_bom_quotes_and_spaces(apply):
    bom = delimited.BYTE_ORDER_MARK
    headers = [f'{bom}"a;1"; B ;', f'"{bom} a""x"']
    assert apply(delimited.header_names, headers) == [["a;1", "B", ""], ['a"x']]


def test_only_exact_null_markers_become_null(apply):
    non_markers = [" NA", "na", "None", "NULL "]
    results = apply(delimited.null_if_missing, [*delimited.NULL_MARKERS, *non_markers])
    assert results == [*[None] * len(delimited.NULL_MARKERS), *non_markers]


def test_sql_quoting_escapes_special_characters(spark):
    raw_text = "it's a \\n `b`"
    result_df = spark.range(1).select(
        expr(f"{literal(raw_text)} AS {identifier(raw_text)}")
    )
    assert result_df.first().asDict() == {raw_text: raw_text}

"""DuckDB reference SQL for the ingestion and validation queries, used to verify them in tests."""

from __future__ import annotations

from starforge.functions.delimited import NULL_MARKERS
from starforge.plans.layouts import ENERGY_SOURCES
from starforge.plans.sql import DECIMAL_PATTERN, parse_date, number, parse_exact_int

_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)


def _fields(record: str) -> str:
    return f"""list_transform(
        regexp_extract_all({record} || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
        lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))"""


_FILES_WITH_HEADERS = f"""(
    SELECT *, list_transform({_fields("ltrim(header_text, chr(65279))")},
                             lambda n: trim(ltrim(n, chr(65279)), ' ')) AS names
    FROM landed_files)"""

_SPLIT_RECORDS = f"""(
    SELECT *, if(record_text = '', [], {_fields("record_text")}) AS fields FROM landed_records)"""

_EXPECTED_COLUMN_CASES = " ".join(
    f"WHEN '{name}' THEN {sorted(source_schema.columns)}"
    for name, source_schema in ENERGY_SOURCES.items()
)

VALIDATED_FILES = f"""(
    SELECT *, len(expected) > 0 AND len(missing_columns) = 0 AS accepted
    FROM (SELECT *,
                 list_filter(expected, lambda n: NOT list_contains(sent, n)) AS missing_columns,
                 list_sort(list_distinct(
                     list_filter(sent, lambda n: NOT list_contains(expected, n)))) AS extra_columns
          FROM (SELECT *, CASE source_name {_EXPECTED_COLUMN_CASES} ELSE [] END AS expected,
                       if(source_name IN ('gaz_dept', 'gaz_region')
                              AND NOT list_contains(names, 'date'),
                          list_transform(names, lambda n: if(n = 'date_annee', 'date', n)),
                          names) AS sent
                FROM {_FILES_WITH_HEADERS})))"""


def landed_rows_sql(source: str, files_sql: str = VALIDATED_FILES) -> str:
    """Build SQL for a source's typed records, with ``landed_at``, ``file_id`` and ``record_no``."""
    types = ENERGY_SOURCES[source].possible_columns
    raw_exprs, typed_exprs = [], []
    for name, data_type in types.items():
        field = f"fields[list_position(names, '{name}')]"
        condition = (
            "NOT list_contains(names, 'date')" if name == "date_annee" else "true"
        )
        raw_exprs.append(
            f"CASE WHEN {condition} AND {field} NOT IN ({_NULL_MARKERS_SQL}) THEN {field} END AS {name}"
        )
        value = {
            "bigint": parse_exact_int(name),
            "double": number(name),
            "string": name,
        }[data_type]
        typed_exprs.append(f"{value} AS {name}")
    return f"""(
        SELECT landed_at, file_id, record_no, {", ".join(typed_exprs)}
        FROM (SELECT landed_at, file_id, record_no, {", ".join(raw_exprs)}
              FROM {_SPLIT_RECORDS} JOIN {files_sql} USING (file_id)
              WHERE source_name = '{source}' AND accepted
                AND len(fields) BETWEEN 1 AND len(names)))"""


CSV_SCAN_BY_HEADER = (
    f"SELECT * EXCLUDE (landed_at) FROM {landed_rows_sql('conso_region')}"
)

CSV_HEADER_CHECK = f"""
    SELECT file_id, source_name, len(names) AS n_columns, missing_columns, extra_columns, accepted
    FROM {VALIDATED_FILES}"""

CSV_BAD_RECORDS = f"""
    SELECT file_id, record_no, source_name, len(fields) AS n_fields, len(names) AS n_header_fields,
           CASE WHEN n_fields = 0 THEN 'empty'
                WHEN n_fields > n_header_fields THEN 'too_many' ELSE 'too_few' END AS problem,
           problem <> 'too_few' AS skipped, record_text
    FROM {_SPLIT_RECORDS} JOIN {_FILES_WITH_HEADERS} USING (file_id)
    WHERE n_fields <> n_header_fields"""

CSV_INFER_TYPES = f"""
    WITH header_fields AS (
        SELECT file_id, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name
        FROM {_FILES_WITH_HEADERS}),
    cells AS (
        SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
        FROM {_SPLIT_RECORDS} JOIN {_FILES_WITH_HEADERS} USING (file_id)
        WHERE len(fields) <= len(names))
    SELECT file_id, column_no, column_name, count(cell) AS n_values,
           CASE WHEN count(cell) = 0 THEN 'double'
                WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *')
                              AND try_cast(trim(cell) AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, '{DECIMAL_PATTERN}')) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM header_fields
    LEFT JOIN (SELECT * FROM cells WHERE cell NOT IN ({_NULL_MARKERS_SQL})) USING (file_id, column_no)
    GROUP BY file_id, column_no, column_name"""

CSV_SCAN_INFERRED = f"""
    WITH cells AS (
        SELECT source_name, file_id, record_no, column_name,
               fields[list_position(names, column_name)] AS cell
        FROM (SELECT *, unnest(list_distinct(names)) AS column_name
              FROM {_SPLIT_RECORDS} JOIN {_FILES_WITH_HEADERS} USING (file_id)
              WHERE len(fields) <= len(names))
        WHERE cell NOT IN ({_NULL_MARKERS_SQL})),
    types AS (
        SELECT source_name, column_name,
               bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *')
                        AND try_cast(trim(cell) AS BIGINT) IS NOT NULL) AS is_whole,
               bool_and(regexp_full_match(cell, '{DECIMAL_PATTERN}')) AS is_number
        FROM cells GROUP BY ALL)
    SELECT source_name, file_id, record_no, column_name,
           if(is_whole, try_cast(trim(cell) AS BIGINT), NULL) AS bigint_value,
           if(is_number AND NOT is_whole, {number("cell")}, NULL) AS double_value,
           if(is_number, NULL, cell) AS string_value
    FROM cells JOIN types USING (source_name, column_name)"""


def _control_totals_sql(source: str) -> str:
    source_schema = ENERGY_SOURCES[source]
    column_exprs = {name: name for name in source_schema.columns} | {
        name: f"coalesce({name}, {fallback.name}::VARCHAR)"
        for name, fallback in source_schema.substitutes.items()
    }
    null_count = " + ".join(f"({expr} IS NULL)::INT" for expr in column_exprs.values())
    double_columns = ", ".join(
        name
        for name, data_type in source_schema.columns.items()
        if data_type == "double"
    )
    return f"""SELECT file_id, {null_count} AS nulls, list_sum([{double_columns}]) AS doubles
               FROM {landed_rows_sql(source)}"""


FILE_RECONCILIATION = f"""
    WITH loaded AS (
        SELECT file_id, count(*) AS n, sum(nulls)::BIGINT AS nulls, sum(doubles) AS double_sum
        FROM ({" UNION ALL ".join(map(_control_totals_sql, ENERGY_SOURCES))}) GROUP BY ALL)
    SELECT file_id, source_name, if(accepted, 'loaded', 'rejected') AS status,
           coalesce(n, 0) AS n_rows,
           (SELECT count(*) FROM landed_records WHERE file_id = f.file_id) - n_rows AS n_skipped,
           coalesce(nulls, 0) AS n_null_cells, double_sum
    FROM {VALIDATED_FILES} f LEFT JOIN loaded USING (file_id)"""

GAZ_FILES_YEARLY = f"""
    SELECT code_officiel_departement AS code_departement,
           coalesce(year({parse_date("date")}), date_annee) AS annee, count(igrm) AS n_values,
           avg(igrm) AS avg_igrm, min(igrm) AS min_igrm, max(igrm) AS max_igrm
    FROM {landed_rows_sql("gaz_dept")}
    WHERE code_departement IS NOT NULL AND annee IS NOT NULL
    GROUP BY ALL"""

RESENT_FILE_CHANGES = f"""
    WITH pairs AS (
        SELECT file_id, delivery_id,
               lag(file_id) OVER (PARTITION BY delivery_id ORDER BY landed_at, file_id)
                   AS previous_file_id
        FROM {VALIDATED_FILES}
        WHERE source_name = 'conso_region' AND accepted
        QUALIFY previous_file_id IS NOT NULL),
    numbered AS MATERIALIZED (
        SELECT file_id, content, row_number() OVER (PARTITION BY file_id, content) AS repeat_no
        FROM (SELECT file_id, row({", ".join(ENERGY_SOURCES["conso_region"].columns)}) AS content
              FROM {landed_rows_sql("conso_region")})),
    same AS (
        SELECT p.file_id, count(*) AS n
        FROM pairs p
        JOIN numbered newer ON newer.file_id = p.file_id
        JOIN numbered older ON older.file_id = p.previous_file_id
         AND older.content IS NOT DISTINCT FROM newer.content AND older.repeat_no = newer.repeat_no
        GROUP BY ALL)
    SELECT p.*, coalesce(n, 0) AS n_same,
           (SELECT count(*) FROM numbered WHERE file_id = p.file_id) - n_same AS n_added,
           (SELECT count(*) FROM numbered WHERE file_id = p.previous_file_id) - n_same AS n_removed
    FROM pairs p LEFT JOIN same USING (file_id)"""

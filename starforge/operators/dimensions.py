"""Operators for building dimension tables from source rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lead, lit, row_number, struct

from starforge.errors import AmbiguousKeysError
from starforge.frames import create_literal_df, union_all
from starforge.functions.quoting import identifier, literal
from starforge.operators.joins import anti_join
from starforge.operators.numbering import get_next_id, with_sequential_ids
from starforge.sinks.versioned import VersionedTable


def get_distinct_members(sources: Iterable[DataFrame], *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns`` across all sources, including nulls."""
    return union_all(source.select(*columns) for source in sources).distinct()


def with_surrogate_key(members: DataFrame, key_col: str, start: int = 0) -> DataFrame:
    """Add a surrogate key ordered by all columns, so ids do not depend on input row order."""
    return with_sequential_ids(members, members.columns, key_col, start)


def append_member(dimension: DataFrame, member: Mapping[str, int | str]) -> DataFrame:
    """Append one literal member to the dimension, without deduplicating."""
    row = [member[name] for name in dimension.columns]
    return dimension.union(
        create_literal_df(dimension.sparkSession, [row], **dict(dimension.dtypes))
    )


def find_ambiguous_codes(dimension: DataFrame, code_col: str) -> DataFrame:
    """Return the codes shared by multiple members, with the count in ``n_members``."""
    member_counts = dimension.groupBy(code_col).agg(expr("count(*) AS n_members"))
    return member_counts.filter("n_members > 1")


def find_code_conflicts(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ambiguous codes of all dimensions. Each must have its code as the first column."""
    return union_all(
        find_ambiguous_codes(dimension, dimension.columns[0]).selectExpr(
            f"{literal(name)} AS dimension_name",
            f"string({identifier(dimension.columns[0])}) AS member_code",
            "n_members",
        )
        for name, dimension in dimensions.items()
    )


def require_unique_codes(dimensions: Mapping[str, DataFrame]) -> None:
    """Raise ``AmbiguousKeysError`` with a few examples if ``find_code_conflicts`` returns rows."""
    conflicts = (
        find_code_conflicts(dimensions).orderBy("dimension_name", "member_code").take(5)
    )
    if conflicts:
        examples = ", ".join(
            f"{row.dimension_name} {row.member_code!r}" for row in conflicts
        )
        raise AmbiguousKeysError(
            f"codes with more than one member, among them: {examples}"
        )


def extend_dimension(
    dimension: VersionedTable, candidates: DataFrame, key_col: str
) -> int:
    """Append the candidates that are not yet in the dimension, assigning new surrogate keys.

    The operation is idempotent and never changes existing ids. Returns the next available id as
    of before the append.
    """
    dimension.create_if_absent(
        candidates.withColumn(key_col, lit(0).cast("bigint")).schema
    )
    existing_members = dimension.read()
    next_id = get_next_id(existing_members, key_col, first=0)
    new_members = anti_join(candidates.distinct(), existing_members, candidates.columns)
    keyed_members = with_surrogate_key(new_members, key_col, next_id)
    if not keyed_members.isEmpty():
        dimension.append(keyed_members)
    return next_id


def get_most_frequent_per_key(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the mode of ``value_cols`` per key. Ties go to the smallest tuple, nulls last."""
    value_counts = df.groupBy(*keys, *value_cols).agg(expr("count(*) AS _votes"))
    tiebreak_sql = ", ".join(
        f"isnull({name}), {name}" for name in map(identifier, value_cols)
    )
    modes = value_counts.groupBy(*keys).agg(
        expr(f"min(struct(-_votes, {tiebreak_sql})) AS _best")
    )
    return modes.select(*keys, *[f"_best.{identifier(name)}" for name in value_cols])


def build_scd2_versions(
    snapshots: DataFrame, key_col: str, period_col: str
) -> DataFrame:
    """Collapse consecutive periods with unchanged attributes into SCD Type 2 versions.

    ``snapshots`` has one row per key and period, so the number of periods bounds the size of a
    window partition. ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the
    current version.
    """
    attribute_cols = [
        name for name in snapshots.columns if name not in (key_col, period_col)
    ]
    window = Window.partitionBy(key_col).orderBy(period_col)
    attributes = struct(*attribute_cols)
    flagged_df = snapshots.withColumn(
        "_starts", ~attributes.eqNullSafe(lag(attributes).over(window))
    )
    return flagged_df.filter("_starts").select(
        key_col,
        row_number().over(window).cast("bigint").alias("version_no"),
        *attribute_cols,
        col(period_col).alias("valid_from"),
        lead(period_col).over(window).alias("valid_to"),
    )

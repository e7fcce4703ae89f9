"""DuckDB SQL fragments shared by the reference queries."""


def seeded_hash_sql(key: str) -> str:
    """Build the seeded hash expression that orders rows for sampling."""
    return f"md5('0:' || {key})"


def split_by_hash(key: str, denominator: int, stratum: str = "1") -> str:
    """Label the first ``1 / denominator`` of each stratum in hash order (rounded up) 'test' and the rest 'train'."""
    row_index = f"row_number() OVER (PARTITION BY {stratum} ORDER BY {seeded_hash_sql(key)}) - 1"
    return f"CASE WHEN ({row_index}) * {denominator} < count(*) OVER (PARTITION BY {stratum}) THEN 'test' ELSE 'train' END"


def correlations(table: str, key: str, cols: list[str], by: str = "") -> str:
    """Build a query for pairwise-complete Pearson correlations of ``cols``; ``by`` is an optional grouping column."""
    unpivot_sql = " UNION ALL ".join(
        f"SELECT {key} AS id, {by or 1} AS part, '{name}' AS name, {name}::DOUBLE AS x FROM {table}"
        for name in cols
    )
    non_null_filter = "FILTER (a.x IS NOT NULL AND b.x IS NOT NULL)"
    return f"""
        SELECT {f"a.part AS {by}," if by else ""} a.name AS column_a, b.name AS column_b, count(*) {non_null_filter} AS pairs,
               CASE WHEN min(a.x) {non_null_filter} < max(a.x) {non_null_filter} AND min(b.x) {non_null_filter} < max(b.x) {non_null_filter}
                    THEN corr(a.x, b.x) END AS correlation
        FROM ({unpivot_sql}) a JOIN ({unpivot_sql}) b USING (id, part) GROUP BY ALL
    """

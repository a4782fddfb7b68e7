"""Domain-free relational operators: projections, joins, grouping, ranking.

Each takes and returns a DataFrame and only builds a logical plan, so
Catalyst keeps its freedom to prune columns, push filters into the scans
and choose join strategies at run time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# --- projections and filters -------------------------------------------------

def filter_in_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose value is in ``values``; an empty list keeps nothing, NULL never matches."""
    vals = [v for v in dict.fromkeys(values) if v is not None]
    if not vals:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(vals))


# --- joins -------------------------------------------------------------------

def join_dimension(left: DataFrame, dim: DataFrame, left_key: str, dim_key: str,
                   columns: Mapping[str, str] | None = None) -> DataFrame:
    """Inner equi-join to a dimension; rows without a match are dropped.

    ``columns`` picks dimension columns as ``source -> output`` so that the
    joined frame carries only what the caller needs.
    """
    picked = dim.select(F.col(dim_key).alias(f"__{dim_key}"),
                        *[F.col(s).alias(t) for s, t in (columns or {}).items()])
    joined = left.join(picked, left[left_key] == picked[f"__{dim_key}"], "inner")
    return joined.drop(f"__{dim_key}")


def join_star(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, str, Mapping[str, str]]]) -> DataFrame:
    """Chain inner joins of a fact to several dimensions.

    NULL or orphan keys drop the fact row; a duplicated dimension key
    would multiply it, so dimensions are expected unique on their key.
    Spark chooses broadcast or sort-merge per join from the sizes it sees.
    """
    out = fact
    for dim, fact_key, dim_key, columns in dims:
        out = join_dimension(out, dim, fact_key, dim_key, columns)
    return out


# --- aggregation -------------------------------------------------------------

def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str | Sequence[Column]) -> DataFrame:
    """One row per key: the row that sorts first by ``order_by`` (descending by default).

    NULL keys form one group. Written as ``row_number() == 1`` so Spark can
    apply its group-limit pushdown ahead of the shuffle.
    """
    order = [F.col(order_by).desc()] if isinstance(order_by, str) else list(order_by)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


# --- ranking -----------------------------------------------------------------

def rank_by_score(df: DataFrame, partition: Sequence[str], score_desc: Sequence[str],
                  rank_column: str = "rank") -> DataFrame:
    """Competition rank within ``partition``, ordering ``score_desc`` descending, NULLs last.

    rank = 1 + rows of the partition strictly ahead, so ties share a rank
    and leave a gap. Rather than sorting every row of a partition in one
    task (one season, or the whole table when ``partition`` is empty), it
    ranks the distinct score tuples, weighted by how many rows hold each,
    and joins the rank back. The score histogram is small even when one
    partition holds most of the rows.
    """
    keys = list(partition) + list(score_desc)
    hist = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    ahead = (Window.partitionBy(*partition) if partition else Window.partitionBy())
    ahead = ahead.orderBy(*[F.col(c).desc_nulls_last() for c in score_desc]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn(
        rank_column, (F.coalesce(F.sum("__n").over(ahead), F.lit(0)) + 1).cast("int")
    ).drop("__n")
    ranked = ranked.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], rank_column)
    cond = [df[k].eqNullSafe(ranked[f"__k{i}"]) for i, k in enumerate(keys)]
    out = df.join(ranked, on=cond, how="inner")
    return out.select(*[df[c] for c in df.columns], ranked[rank_column])


def leaderboard(df: DataFrame, group_keys: Sequence[str], points: str, position: str,
                season: str = "race_year") -> DataFrame:
    """Season table: total points, wins and rank by points then wins.

    total_points sums points as a double (NULL when every value is NULL);
    wins counts rows at position 1.
    """
    agg = df.groupBy(*group_keys).agg(
        F.sum(F.col(points).cast("double")).alias("total_points"),
        F.count(F.when(F.col(position) == 1, F.lit(1))).alias("wins"),
    )
    return rank_by_score(agg, [season], ["total_points", "wins"])

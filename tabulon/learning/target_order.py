"""Target encoding of categorical features, so that one threshold separates low-target from high-target categories.

For regression and binary classification, these thresholds include the optimal categorical split at a tree's
root (Breiman et al., 1984). The same encoding is used regardless of cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import nested_literal
from tabulon.runtime import broadcast_if_small, materialize

# Up to this many levels per feature are inlined in the query plan; larger mappings are joined as lookup tables.
MAX_INLINE_LEVELS = 2_000


@dataclass(frozen=True)
class TargetEncoder:
    """Per-feature mappings from category code to encoded value (level), inline in ``listed`` or in lookup ``tables``.

    A level is the category's mean target. For multiclass targets, it is the most frequent class plus half that
    class's proportion. Codes not seen in training fall back to ``unseen``, the level computed over all rows.
    """

    arities: list[int]
    listed: dict[int, list[float | None]]
    tables: dict[int, DataFrame]
    unseen: float

    @staticmethod
    def fit(df: DataFrame, arities: Sequence[int], num_classes: int) -> TargetEncoder:
        """Compute the levels of the categorical features (those with nonzero arity) from weighted rows."""
        categorical_indices = [i for i, arity in enumerate(arities) if arity]
        feature = F.col("feature")
        exploded_df = df.where("weight > 0").withColumn(
            "feature",
            F.explode(nested_literal([-1, *categorical_indices], "array<int>")),
        )
        levels_df = _compute_target_levels(
            exploded_df.withColumn("code", F.get("features", feature).cast("int")),
            num_classes,
        )
        high_cardinality = [
            i for i in categorical_indices if arities[i] > MAX_INLINE_LEVELS
        ]
        lookup_df = materialize(levels_df) if high_cardinality else levels_df
        inline_levels = {
            (i, code): level
            for i, code, level in lookup_df.where(
                ~feature.isin(high_cardinality)
            ).collect()
        }
        return TargetEncoder(
            list(arities),
            {
                i: [inline_levels.get((i, code)) for code in range(arities[i])]
                for i in categorical_indices
                if i not in high_cardinality
            },
            {
                i: lookup_df.where(feature == i).drop("feature")
                for i in high_cardinality
            },
            inline_levels[-1, None],
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each category code in ``features`` with its level."""

        def encode_value(value: Column, levels: Column) -> Column:
            encoded = F.coalesce(F.get(levels, value.cast("int")), F.lit(self.unseen))
            return F.when(levels.isNull(), value).otherwise(encoded)

        inline_levels = nested_literal(
            [self.listed.get(i) for i in range(len(self.arities))],
            "array<array<double>>",
        )
        df = df.withColumn(
            "features", F.zip_with("features", inline_levels, encode_value)
        )
        for i, table in self.tables.items():
            lookup_df = broadcast_if_small(
                table.toDF("_code", "_level"), self.arities[i]
            )
            encoded_features = F.concat(
                F.slice("features", 1, i),
                F.array(F.coalesce("_level", F.lit(self.unseen))),
                F.slice("features", i + 2, len(self.arities)),
            )
            joined_df = df.join(
                lookup_df, F.col("features")[i].cast("int") == F.col("_code"), "left"
            )
            df = joined_df.withColumn("features", encoded_features).drop(
                "_code", "_level"
            )
        return df


def _compute_target_levels(df: DataFrame, num_classes: int) -> DataFrame:
    """Compute each category's level, rounded to single precision to mask differences caused by summation order."""
    level = F.sum(F.col("label") * F.col("weight")) / F.sum("weight")
    if num_classes > 2:
        df = df.groupBy("feature", "code", "label").agg(F.sum("weight").alias("weight"))
        level = (
            F.max(F.struct("weight", "label"))["label"]
            + F.max("weight") / F.sum("weight") / 2
        )
    return df.groupBy("feature", "code").agg(
        level.cast("float").cast("double").alias("level")
    )

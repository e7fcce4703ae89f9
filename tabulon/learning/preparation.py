"""Build feature vectors from DataFrame columns, using statistics from the training rows only.

MLlib's stages differ in small ways that change results: they use an uninterpolated median and the sample standard
deviation, scale constant columns to 0.5, and order categories by frequency. Each stage also needs its own scan,
whereas this module shares a single scan.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any, Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabulon.functions.columns import column, columns, nested_literal, quote_identifier
from tabulon.functions.numbers import weighted_mean, weighted_variance
from tabulon.learning.base import FittedModel
from tabulon.learning.layout import MAX_DENSE_FEATURES
from tabulon.operators.ordering import desc_nulls_last, with_row_index
from tabulon.operators.profiling import LOW_CARDINALITY
from tabulon.operators.quantiles import column_medians
from tabulon.operators.reshaping import column_roles
from tabulon.runtime import broadcast_if_small, collect_bounded, materialize

# Up to this many categories per column are stored inline in the model; larger sets are joined from a lookup table.
MAX_INLINE_CATEGORIES = 200
MAX_FEATURE_NAMES = 1_000_000


@dataclass(frozen=True)
class PreprocessingConfig:
    """Imputation, scaling and categorical encoding settings.

    Null categories are imputed with ``null_category``, or with the mode if ``fill_commonest`` is set; otherwise they
    are treated as unseen. Columns with more than ``code_above`` distinct values are ordinal encoded, and the rest
    are one-hot encoded.
    """

    number_fill: Literal["mean", "median"] | None = "mean"
    scale: Literal["standard", "minmax"] | None = "standard"
    null_category: str | None = None
    fill_commonest: bool = False
    code_above: int | None = None
    drop_first: bool = False


STANDARD = PreprocessingConfig(null_category="missing", code_above=LOW_CARDINALITY)
MINMAX = PreprocessingConfig(scale="minmax", fill_commonest=True, drop_first=True)
ONE_HOT = PreprocessingConfig()
ONE_HOT_DROP_FIRST = PreprocessingConfig(drop_first=True)
ORDINAL = PreprocessingConfig(
    scale=None, null_category="\N{SYMBOL FOR NULL}", code_above=-1
)
PASSTHROUGH = PreprocessingConfig(number_fill=None, scale=None, code_above=-1)

PRESETS = {
    "standard": STANDARD,
    "minmax": MINMAX,
    "indicators": PreprocessingConfig(null_category="missing"),
    "codes": ORDINAL,
    "none": PASSTHROUGH,
}


class Feature(NamedTuple):
    """The name and source column of one element of the feature vector."""

    name: str
    source: str


@dataclass(frozen=True)
class NumericScaler:
    """Parameters for ``(x - centre) / spread`` after imputation. A constant column has spread 0 and scales to 0."""

    source: str
    fill: float
    centre: float = 0.0
    spread: float = 1.0


@dataclass(frozen=True)
class CategoryEncoder:
    """One-hot encoding of ``count`` categories, or ordinal encoding if ``is_coded`` is set.

    Ordinal codes start at 0. Unseen values get the code ``count``, or all zeros when one-hot encoded. Categories
    are stored in ``values`` or, if there are too many to inline in the query plan, in a lookup ``table`` with
    ``category`` and ``position`` columns. Both produce the same features.
    """

    source: str
    fill: str | None
    is_coded: bool
    count: int
    values: list[str]
    table: DataFrame | None = None

    @property
    def width(self) -> int:
        return 1 if self.is_coded else self.count

    @property
    def feature_names(self) -> list[str]:
        if self.is_coded:
            return [self.source]
        lookup_rows = (
            []
            if self.table is None
            else collect_bounded(self.table, MAX_FEATURE_NAMES, "feature names")
        )
        values = self.values or [
            row.category for row in sorted(lookup_rows, key=lambda row: row.position)
        ]
        return [f"{self.source}_{value}" for value in values]

    def as_lookup(self, first_index: int) -> dict[str, Any]:
        """Return the encoder parameters to embed in the query plan, with features starting at ``first_index``."""
        return {**vars(self), "table": None, "first_index": first_index}


_NUMERIC_PARAMS_SCHEMA = (
    "array<struct<source string, fill double, centre double, spread double>>"
)
_CATEGORY_PARAMS_SCHEMA = """array<struct<
    source string, fill string, is_coded boolean, count int, values array<string>, first_index int
>>"""


@dataclass(eq=False)
class Preprocessor(FittedModel):
    """Adds a ``features`` column, numeric features first, to any batch or streaming DataFrame with the fitted columns.

    Wide vectors are stored sparsely, so each row needs at most one entry per column regardless of cardinality.
    Fitted parameters are embedded in the query plan as literals rather than as one expression per column. Otherwise
    the generated code for a wide table would be too large for the JVM to compile and would run ten times slower.
    """

    numbers: list[NumericScaler]
    categories: list[CategoryEncoder]

    @property
    def sources(self) -> list[str]:
        return [transformer.source for transformer in (*self.numbers, *self.categories)]

    @property
    def width(self) -> int:
        return len(self.numbers) + sum(encoder.width for encoder in self.categories)

    @property
    def arities(self) -> list[int]:
        """The number of possible codes for each feature, or 0 if it is not ordinal encoded."""
        by_encoder = (
            [encoder.count + 1] if encoder.is_coded else [0] * encoder.count
            for encoder in self.categories
        )
        return [0] * len(self.numbers) + [
            arity for encoder_arities in by_encoder for arity in encoder_arities
        ]

    @property
    def features(self) -> list[Feature]:
        categorical = (
            Feature(name, encoder.source)
            for encoder in self.categories
            for name in encoder.feature_names
        )
        return [
            *(Feature(scaler.source, scaler.source) for scaler in self.numbers),
            *categorical,
        ]

    def entries(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return features in long format, with a ``feature`` name and ``value`` per input row and ``input_column``."""

        def build_entry(fitted: Column, feature: Column, value: Column) -> Column:
            return F.struct(
                fitted["source"].alias("input_column"),
                feature.alias("feature"),
                value.alias("value"),
            )

        def build_numeric_entry(value: Column, fitted: Column) -> Column:
            return build_entry(fitted, fitted["source"], _scale(value, fitted))

        def build_categorical_entry(cell: Column, fitted: Column) -> Column:
            one_hot_name = F.concat(
                fitted["source"], F.lit("_"), F.coalesce(cell["value"], fitted["fill"])
            )
            name = F.when(fitted["is_coded"], fitted["source"]).when(
                _value(cell, fitted) > 0, one_hot_name
            )
            return build_entry(fitted, name, _value(cell, fitted))

        joined_df, numbers, categories = self._each(
            df, build_numeric_entry, build_categorical_entry
        )
        return joined_df.select(
            *columns(keep_cols), F.inline(F.concat(numbers, categories))
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        if self.width <= MAX_DENSE_FEATURES:
            joined_df, numbers, categories = self._each(df, _scale, _dense_features)
            vector = F.concat(numbers, F.flatten(categories))
        else:
            joined_df, numbers, categories = self._each(df, _scale, _sparse_entry)
            indexed = F.transform(
                numbers,
                lambda value, i: F.struct(i.alias("index"), value.alias("value")),
            )
            joined_df = joined_df.withColumn(
                "_set",
                F.filter(F.concat(indexed, categories), lambda x: x["value"] != 0),
            )
            vector = F.struct(
                F.col("_set.index").alias("indices"),
                F.col("_set.value").alias("values"),
            )
        return joined_df.select(
            *columns([name for name in df.columns if name != "features"]),
            vector.alias("features"),
        )

    def _each(
        self, df: DataFrame, numeric_fn: Callable, categorical_fn: Callable
    ) -> tuple[DataFrame, Column, Column]:
        """Apply ``numeric_fn(value, fitted)`` or ``categorical_fn(cell, fitted)`` to each input column.

        Return ``df`` joined to any lookup tables, and the numeric and categorical result arrays to select from it.
        """
        dtypes, cells = dict(df.dtypes), []
        for i, encoder in enumerate(self.categories):
            value_sql = _category(encoder.source, dtypes)
            position_sql = "CAST(NULL AS bigint)"
            if encoder.table is not None:
                position_sql = f"_position{i}"
                lookup_df = broadcast_if_small(
                    encoder.table.toDF(f"_category{i}", position_sql), encoder.count
                )
                df = df.join(
                    lookup_df,
                    F.coalesce(F.expr(value_sql), F.lit(encoder.fill))
                    == F.col(f"_category{i}"),
                    "left",
                )
            cells.append(
                f"named_struct('value', {value_sql}, 'position', {position_sql})"
            )
        numbers = _typed_array(
            (_cast_double_sql(scaler.source) for scaler in self.numbers), "double"
        )
        categories = _typed_array(cells, "struct<value string, position bigint>")
        offsets = accumulate(
            (encoder.width for encoder in self.categories), initial=len(self.numbers)
        )
        scalers = nested_literal(
            [vars(scaler) for scaler in self.numbers], _NUMERIC_PARAMS_SCHEMA
        )
        encoders = nested_literal(
            [
                encoder.as_lookup(offset)
                for encoder, offset in zip(self.categories, offsets)
            ],
            _CATEGORY_PARAMS_SCHEMA,
        )
        return (
            df,
            F.zip_with(numbers, scalers, numeric_fn),
            F.zip_with(categories, encoders, categorical_fn),
        )


def _scale(value: Column, fitted: Column) -> Column:
    return F.coalesce(
        F.try_divide(
            F.coalesce(value, fitted["fill"]) - fitted["centre"], fitted["spread"]
        ),
        F.lit(0.0),
    )


def _position(cell: Column, fitted: Column) -> Column:
    inline_position = F.array_position(
        fitted["values"], F.coalesce(cell["value"], fitted["fill"])
    )
    return F.coalesce(
        cell["position"],
        F.pmod(inline_position - 1, fitted["count"] + 1),
        fitted["count"],
    ).cast("int")


def _value(cell: Column, fitted: Column) -> Column:
    """Return the ordinal code or, for one-hot encoding, 1 if the category has a feature and 0 otherwise."""
    position = _position(cell, fitted)
    return (
        F.when(fitted["is_coded"], position)
        .otherwise((position < fitted["count"]).cast("int"))
        .cast("double")
    )


def _dense_features(cell: Column, fitted: Column) -> Column:
    """Encode a category as a dense array. One-hot vectors are sliced from an array of zeros with a 1 in the middle."""
    position = _position(cell, fitted)
    zeros = [0] * MAX_DENSE_FEATURES
    one_hot = F.slice(
        nested_literal([*zeros, 1, *zeros], "array<double>"),
        MAX_DENSE_FEATURES + 1 - position,
        fitted["count"],
    )
    return F.when(fitted["is_coded"], F.array(position.cast("double"))).otherwise(
        one_hot
    )


def _sparse_entry(cell: Column, fitted: Column) -> Column:
    index = fitted["first_index"] + F.when(fitted["is_coded"], 0).otherwise(
        _position(cell, fitted)
    )
    return F.struct(index.alias("index"), _value(cell, fitted).alias("value"))


def fit_preprocessor(
    train: DataFrame,
    numbers: Sequence[str],
    categories: Sequence[str],
    config: PreprocessingConfig,
    copies: str | None = None,
    inline_categories: int = MAX_INLINE_CATEGORIES,
) -> Preprocessor:
    """Fit imputation values, scalers and category encoders. ``copies`` names an optional frequency weight column."""
    dtypes, (numeric_cols, _) = dict(train.dtypes), column_roles(train)
    cells = F.arrays_zip(
        nested_literal([*numbers, *categories], "array<string>"),
        _typed_array(
            ["NULL"] * len(numbers) + [_category(name, dtypes) for name in categories],
            "string",
        ),
        _typed_array(map(_cast_double_sql, numbers), "double"),
    )
    x, n = F.col("x"), F.col("n")
    summary_df = (
        train.select(
            F.inline(cells).alias("source", "category", "x"),
            column(copies or F.lit(1)).alias("n"),
        )
        .groupBy("source", "category")
        .agg(
            F.sum(n).alias("rows"),
            F.sum(F.when(x.isNotNull(), n)).alias("present"),
            weighted_mean(x, n).alias("mean"),
            weighted_variance(x, n).alias("variance"),
            F.min(x).alias("low"),
            F.max(x).alias("high"),
        )
    )
    high_cardinality_cols = []
    rows = summary_df.limit(inline_categories + 1).collect()
    if len(rows) > inline_categories:
        summary_df = materialize(summary_df)
        high_cardinality_cols = [
            name
            for name, size in summary_df.groupBy("source").count().collect()
            if size > inline_categories
        ]
        rows = summary_df.where(~F.col("source").isin(high_cardinality_cols)).collect()
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)

    medians = (
        column_medians(train, numbers, copies) if config.number_fill == "median" else {}
    )
    scalers = [
        _fit_scaler(name, rows_by_source[name], medians.get(name), config)
        for name in numbers
    ]
    encoders = [
        (
            _fit_lookup_encoder(
                name,
                summary_df.where(F.col("source") == name),
                name in numeric_cols,
                config,
            )
            if name in high_cardinality_cols
            else _fit_inline_encoder(
                name, rows_by_source[name], name in numeric_cols, config
            )
        )
        for name in categories
    ]
    return Preprocessor(scalers, encoders)


def _typed_array(elements: Iterable[str], data_type: str) -> Column:
    return F.expr(f"CAST(array({', '.join(elements)}) AS array<{data_type}>)")


def _cast_double_sql(name: str) -> str:
    return f"nanvl(CAST({quote_identifier(name)} AS double), NULL)"


def _category(name: str, dtypes: Mapping[str, str]) -> str:
    """Return SQL that casts a categorical column to string, formatting whole floats such as 7.0 as 7."""
    if dtypes[name] in ("double", "float"):
        value_sql = quote_identifier(name)
        integer_sql = f"try_cast({quote_identifier(name)} AS bigint)"
        return f"IF({value_sql} = {integer_sql}, string({integer_sql}), string({value_sql}))"
    return f"string({quote_identifier(name)})"


def _fit_scaler(
    name: str, summary: list[Row], median: float | None, config: PreprocessingConfig
) -> NumericScaler:
    if not summary or not summary[0].present:
        return NumericScaler(name, 0.0, spread=0.0)
    stats = summary[0]
    fill = {"mean": stats.mean, "median": median, None: math.nan}[config.number_fill]
    if config.scale is None:
        return NumericScaler(name, fill)
    if config.scale == "minmax" or stats.low == stats.high:
        return NumericScaler(name, fill, stats.low, stats.high - stats.low)
    non_null_fraction = stats.present / stats.rows
    shift = fill - stats.mean
    imputed_variance = non_null_fraction * (
        stats.variance + (1 - non_null_fraction) * shift**2
    )
    return NumericScaler(
        name,
        fill,
        stats.mean + (1 - non_null_fraction) * shift,
        math.sqrt(imputed_variance),
    )


def _fit_inline_encoder(
    name: str, summary: list[Row], is_numeric: bool, config: PreprocessingConfig
) -> CategoryEncoder:
    counts = {row.category: row.rows for row in summary if row.category is not None}
    values = sorted(counts, key=float if is_numeric else None)
    fill = (
        max(values, key=counts.get, default=None)
        if config.fill_commonest
        else config.null_category
    )
    if len(counts) < len(summary) and fill is not None and fill not in counts:
        values = [*values, fill] if is_numeric else sorted([*values, fill])
    is_ordinal, num_dropped = _choose_encoding(len(counts), config)
    return CategoryEncoder(
        name, fill, is_ordinal, len(values[num_dropped:]), values[num_dropped:]
    )


def _fit_lookup_encoder(
    name: str, summary_df: DataFrame, is_numeric: bool, config: PreprocessingConfig
) -> CategoryEncoder:
    category = F.col("category")
    non_null_df = summary_df.dropna(subset="category")
    sort_key = category.try_cast("double" if is_numeric else "string").asc_nulls_last()
    fill = config.null_category
    if config.fill_commonest:
        fill = non_null_df.orderBy(desc_nulls_last("rows"), sort_key).first().category
    is_ordinal, num_dropped = _choose_encoding(non_null_df.count(), config)
    values_df = (
        summary_df.select(F.coalesce(category, F.lit(fill)).alias("category"))
        .dropna()
        .distinct()
    )
    lookup_df = (
        with_row_index(values_df, [sort_key])
        .withColumn("position", F.col("position") - num_dropped)
        .where("position >= 0")
    )
    return CategoryEncoder(name, fill, is_ordinal, lookup_df.count(), [], lookup_df)


def _choose_encoding(cardinality: int, config: PreprocessingConfig) -> tuple[bool, int]:
    """Return whether to use ordinal encoding and the number of leading categories to drop."""
    is_ordinal = config.code_above is not None and cardinality > config.code_above
    return is_ordinal, int(config.drop_first and not is_ordinal)

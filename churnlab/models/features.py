"""Encode the user table as feature vectors with named features.

A vector holds the six scaled measures, then 0/1 flags for gender, each operating system and each
state. Churn models also get the end level; downgrade models do not, because it is their label.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import OneHotEncoder, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.domain import MEASURES
from churnlab.functions.values import flag, one_hot, ratio_or_zero
from churnlab.models.concurrency import map_concurrently
from churnlab.operators.frequencies import build_vocabulary
from churnlab.operators.joins import Lookup, join_lookup, union_all
from churnlab.operators.quantiles import (
    approx_discrete_quartiles,
    compute_discrete_quartiles,
)
from churnlab.sources.tables import create_local_df

# Categorical column of the user table -> feature name prefix, as in ``os=Linux``.
CATEGORIES = {"os_version": "os", "state": "state"}

# For tools without vector support: the six scaled measures and an array of all other features.
PLAIN_COLUMNS = (*(f"{name}_scaled" for name in MEASURES), "flags")

_RANGES_SCHEMA = ", ".join(f"{name} double" for name in MEASURES)
_VOCABULARY_SCHEMA = "dimension string, value string, count bigint, place int"


class Categories:
    """Categorical vocabulary, kept as a DataFrame because dirty data has unbounded cardinality."""

    def __init__(self, vocabulary: DataFrame):
        self.lookup = Lookup(vocabulary)
        sizes = dict(self.lookup.table.groupBy("dimension").count().collect())
        self.sizes = {column: sizes.get(column, 0) for column in CATEGORIES}

    @classmethod
    def of(cls, users: DataFrame) -> "Categories":
        """Build the vocabulary from the non-null categorical values of a user table."""
        return cls(build_vocabulary(users, list(CATEGORIES)))

    def with_places(self, users: DataFrame) -> DataFrame:
        """Add the category index ``<column>_place``, which is null for null or unseen values."""
        for column in CATEGORIES:
            values = self.lookup.table.filter(F.col("dimension") == column).select(
                "value", "place"
            )
            lookup = self.lookup.narrowed(values.toDF(column, f"{column}_place"))
            users = lookup.join(users, [column], "left").select(
                *users.columns, f"{column}_place"
            )
        return users

    def flags(self, column: str) -> Column:
        """Return the column's one-hot encoded array. Requires :meth:`with_places`."""
        return one_hot(F.col(f"{column}_place"), self.sizes[column])

    def slots(self) -> DataFrame:
        """Return the churn vector layout: ``idx``, ``feature`` and ``users`` per category."""
        fixed = [
            {"idx": idx, "feature": name}
            for idx, name in enumerate([*MEASURES, "gender"])
        ]
        category_dfs, offset = [], len(fixed)
        for column, prefix in CATEGORIES.items():
            values = self.lookup.table.filter(F.col("dimension") == column)
            feature = F.concat(F.lit(f"{prefix}="), "value")
            indexed = values.select(F.col("place") + offset, feature, "count")
            category_dfs.append(indexed.toDF("idx", "feature", "users"))
            offset += self.sizes[column]
        fixed.append({"idx": offset, "feature": "end_level"})
        ddl = "idx int, feature string, users bigint"
        return union_all(
            [create_local_df(self.lookup.table.sparkSession, fixed, ddl), *category_dfs]
        )


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes any user table using previously fitted interquartile ranges and categories.

    Null and unseen categories are encoded as all zeros.
    """

    ranges: Mapping[str, float]
    categories: Categories

    @classmethod
    def fit(cls, users: DataFrame) -> "FeatureEncoder":
        """Fit the encoder on a user table, scanning it twice. Labels are not used."""
        steps = [interquartile_ranges, Categories.of]
        return cls(
            *map_concurrently(users.sparkSession, lambda step: step(users), steps)
        )

    def with_columns(self, users: DataFrame, target: str) -> DataFrame:
        """Add the features as ``PLAIN_COLUMNS``, plus the :meth:`Categories.with_places` indices."""
        flag_arrays = [F.array(is_male()), *map(self.categories.flags, CATEGORIES)]
        flag_arrays += [F.array("downgrade")] if target == "churn" else []
        columns = scaled_measures(self.ranges) | {"flags": F.concat(*flag_arrays)}
        return self.categories.with_places(users).withColumns(columns)

    def transform(self, users: DataFrame, target: str) -> DataFrame:
        """Add the sparse vector ``features`` for predicting ``target``."""
        scaled_cols = {
            f"_{name}": value for name, value in scaled_measures(self.ranges).items()
        }
        indexed = self.categories.with_places(users)
        encoded = indexed.withColumns(scaled_cols | {"_gender": is_male()})
        for column, size in self.categories.sizes.items():
            if size:
                encoded = _with_sparse_one_hot(encoded, column, size)
        if target == "churn":
            encoded = encoded.withColumn("_end_level", F.col("downgrade"))

        inputs = encoded.columns[len(indexed.columns) :]
        assembler = VectorAssembler(
            inputCols=inputs, outputCol="features", handleInvalid="keep"
        )
        names = self._slot_names if target == "churn" else self._slot_names[:-1]
        vectors = assembler.transform(encoded).select(*users.columns, "features")
        return vectors.withMetadata(
            "features", _build_vector_metadata(names, numeric=MEASURES)
        )

    @cached_property
    def _slot_names(self) -> list[str]:
        """Feature names for MLlib's column metadata. Only this step collects the vocabulary."""
        return [row.feature for row in sorted(self.categories.slots().collect())]

    def save(self, spark: SparkSession, path: str) -> None:
        create_local_df(spark, [self.ranges], _RANGES_SCHEMA).write.parquet(
            f"{path}/ranges"
        )
        self.categories.lookup.table.write.parquet(f"{path}/categories")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        ranges = (
            spark.read.schema(_RANGES_SCHEMA).parquet(f"{path}/ranges").first().asDict()
        )
        categories = spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{path}/categories")
        return cls(ranges, Categories(categories))


def is_male() -> Column:
    """Return the gender flag: 1 for ``M``, and 0 for anything else."""
    return flag(F.col("gender") == "M")


def is_unseen(column: str) -> Column:
    """Check for a non-null, out-of-vocabulary value. Requires :meth:`Categories.with_places`."""
    return F.col(column).isNotNull() & F.col(f"{column}_place").isNull()


def unpivot_measures(users: DataFrame) -> DataFrame:
    """Unpivot to one (``measure``, ``value``) row per user and measure."""
    values = users.select(*[F.col(name).cast("double") for name in MEASURES])
    return values.unpivot([], None, "measure", "value")


def measure_quartiles(users: DataFrame) -> dict[str, tuple[float, float]]:
    """Return each measure's exact Q1 and Q3 over all users, or zeros for empty input."""
    quartiles = compute_discrete_quartiles(unpivot_measures(users), ["measure"])
    by_measure = {row.measure: (row.q1, row.q3) for row in quartiles.collect()}
    return {name: by_measure.get(name, (0.0, 0.0)) for name in MEASURES}


def interquartile_ranges(users: DataFrame) -> dict[str, float]:
    """Return each measure's exact interquartile range (Q3 - Q1) over all users."""
    return {name: q3 - q1 for name, (q1, q3) in measure_quartiles(users).items()}


def approx_scaler_quartiles(users: DataFrame) -> DataFrame:
    """Return each measure's row count, min, max, approximate quartiles and scaling factor."""
    stats = []
    for name in MEASURES:
        value = F.col(name).cast("double")
        quartiles = approx_discrete_quartiles(value)
        q1, q3 = quartiles[0], quartiles[2]
        stats.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.count("*").alias("n"),
                F.min(value).alias("minimum"),
                F.max(value).alias("maximum"),
                q1.alias("q1"),
                q3.alias("q3"),
                F.when(q1.isNotNull(), ratio_or_zero(F.lit(1), q3 - q1)).alias(
                    "factor"
                ),
            )
        )
    return users.agg(F.array(*stats).alias("reports")).select(F.inline("reports"))


def scaled_measures(ranges: Mapping[str, float]) -> dict[str, Column]:
    """Build ``<measure>_scaled`` columns: divided by the IQR, uncentred; 0 if the IQR is 0."""
    return {
        f"{name}_scaled": F.col(name) / ranges[name] if ranges[name] else F.lit(0.0)
        for name in MEASURES
    }


def with_column_names(layout: DataFrame) -> DataFrame:
    """Add a unique ``column_name`` per feature, using only lower-case letters, digits and ``_``."""
    name = F.col("column_name")
    sanitized = layout.withColumn(
        "column_name", F.regexp_replace(F.lower("feature"), "[^a-z0-9]+", "_")
    )
    name_counts = sanitized.groupBy(name).agg(
        F.min("idx").alias("owner"), F.count("*").alias("slots")
    )
    joined = join_lookup(
        sanitized, name_counts.filter(F.col("slots") > 1), ["column_name"], "left"
    )
    # Sanitized names never contain consecutive underscores, so this suffix cannot collide.
    unique_name = F.when(
        F.col("idx") > F.col("owner"), F.concat_ws("__", name, "idx")
    ).otherwise(name)
    return joined.select(*layout.columns, unique_name.alias("column_name"))


def vocabulary_table(users: DataFrame) -> DataFrame:
    """List the churn vector's features with sanitized column names and per-category user counts."""
    return with_column_names(Categories.of(users).slots())


def categorical_features(users: DataFrame) -> DataFrame:
    """Encode each user's gender, operating system, state and end level as 0/1 values."""
    categories = Categories.of(users)
    gender = F.col("gender")
    return categories.with_places(users).select(
        "user_id",
        F.when(gender == "M", 1).when(gender == "F", 0).alias("gender"),
        *CATEGORIES,
        *[
            categories.flags(column).alias(f"{prefix}_flags")
            for column, prefix in CATEGORIES.items()
        ],
        F.col("downgrade").alias("end_level"),
    )


def with_measure_vector(users: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Assemble ``features`` from the unscaled measures and ``extra_cols``, without an encoder."""
    return VectorAssembler(
        inputCols=[*MEASURES, *extra_cols], outputCol="features"
    ).transform(users)


def get_feature_names(df: DataFrame) -> list[str]:
    """Return the feature names from the ``features`` column metadata, in index order."""
    attrs_by_type = df.schema["features"].metadata["ml_attr"]["attrs"].values()
    names_by_index = {
        attr["idx"]: attr["name"] for attrs in attrs_by_type for attr in attrs
    }
    return [names_by_index[idx] for idx in range(len(names_by_index))]


def get_numeric_feature_names(df: DataFrame) -> list[str]:
    """Return the names of the numeric features; all others are binary flags."""
    attrs_by_type = df.schema["features"].metadata["ml_attr"]["attrs"]
    return [attr["name"] for attr in attrs_by_type.get("numeric", [])]


def with_feature_values(
    df: DataFrame, names: Sequence[str], output_col: str
) -> DataFrame:
    """Add the named features as an array, leaving the vector sparse. Missing features are 0."""
    present = sorted(set(names) & set(get_feature_names(df)))
    if present:
        sliced = VectorSlicer(
            inputCol="features", outputCol=output_col, names=present
        ).transform(df)
        df = sliced.withColumn(output_col, vector_to_array(output_col))
    values = {name: F.col(output_col)[idx] for idx, name in enumerate(present)}
    return df.withColumn(
        output_col, F.array(*[values.get(name, F.lit(0.0)) for name in names])
    )


def active_flag_indices(df: DataFrame) -> Column:
    """Return the indices of the binary features set to 1, without densifying the vector."""
    numeric = set(get_numeric_feature_names(df))
    numeric_indices = [
        idx for idx, name in enumerate(get_feature_names(df)) if name in numeric
    ]
    vector = F.unwrap_udt("features")

    def get_nonzero_index(value: Column, position: Column) -> Column:
        return F.when(
            value != 0, F.coalesce(F.get(vector["indices"], position), position)
        )

    nonzero_indices = F.array_compact(F.transform(vector["values"], get_nonzero_index))
    return F.filter(nonzero_indices, lambda idx: ~idx.isin(numeric_indices))


def select_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Slice ``features`` to the named features, in the given order. Missing features are 0."""
    return (
        with_feature_values(df, names, "_selected")
        .withColumn("features", array_to_vector("_selected"))
        .withMetadata(
            "features", _build_vector_metadata(names, get_numeric_feature_names(df))
        )
        .drop("_selected")
    )


def expand_feature_vector(df: DataFrame, categories: Categories) -> DataFrame:
    """Replace the churn vector with one column per feature, named by :func:`with_column_names`."""
    layout = sorted(with_column_names(categories.slots()).collect())
    return (
        df.withColumn("features", vector_to_array("features"))
        .withColumns({row.column_name: F.col("features")[row.idx] for row in layout})
        .drop("features")
    )


def _with_sparse_one_hot(df: DataFrame, column: str, size: int) -> DataFrame:
    """Add the one-hot vector ``_<column>``. Null and unseen values use an extra, dropped index."""
    index = F.ifnull(F.col(f"{column}_place"), F.lit(size))
    metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
    indexed = df.select("*", index.alias("_index", metadata=metadata))
    encoder = OneHotEncoder(inputCol="_index", outputCol=f"_{column}", dropLast=True)
    return encoder.fit(indexed).transform(indexed).drop("_index")


def _build_vector_metadata(names: Sequence[str], numeric: Sequence[str]) -> dict:
    """Build MLlib vector metadata. Marking features as binary lets trees skip threshold search."""
    attributes: dict[str, list[dict]] = {}
    for idx, name in enumerate(names):
        attr_type = "numeric" if name in numeric else "binary"
        attributes.setdefault(attr_type, []).append({"idx": idx, "name": name})
    return {"ml_attr": {"attrs": attributes, "num_attrs": len(names)}}

"""The five tables of the star schema, with helpers to load, join and query them."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flatmart import schemas
from flatmart.operators.joins import join_lookup
from flatmart.operators.validation import conform_to_schema
from flatmart.sources.tables import load_table, read_table


@dataclass(frozen=True)
class Dimension:
    """A dimension's table name, surrogate key column and natural key columns."""

    name: str
    key: str
    natural_key: tuple[str, ...]


TIME = Dimension("time", "time_id", ("month",))
LOCATION = Dimension("location", "location_id", ("town", "street_name", "block"))
FLAT = Dimension(
    "flat", "flat_id", ("flat_type", "flat_model", "storey_range", "floor_area_sqm")
)
LEASE = Dimension("lease", "lease_id", ("lease_commence_date", "remaining_lease"))

# Location is the only dimension that grows with the fact table, so only its join may shuffle.
# This join order runs that shuffle while the rows are narrowest.
DIMENSIONS = (LOCATION, FLAT, TIME, LEASE)

# The dimensions' surrogate keys, in fact table column order.
DIMENSION_KEYS = (TIME.key, LOCATION.key, FLAT.key, LEASE.key)

SCHEMAS = {
    "resale": schemas.RESALE_FACT,
    "location": schemas.DIM_LOCATION,
    "flat": schemas.DIM_FLAT,
    "lease": schemas.DIM_LEASE,
    "time": schemas.DIM_TIME,
}

# The name of each table in a data directory.
STORED_NAMES = {
    "resale": "resale_fact",
    "location": "dim_location",
    "flat": "dim_flat",
    "lease": "dim_lease",
    "time": "dim_time",
}


@dataclass(frozen=True)
class Star:
    """The fact table `resale`, with one row per sale, and its dimensions, whose ids are unique."""

    resale: DataFrame
    location: DataFrame
    flat: DataFrame
    lease: DataFrame
    time: DataFrame

    @classmethod
    def among(cls, tables: Mapping[str, DataFrame]) -> "Star":
        """Create a star from a mapping of tables by name, ignoring any extra entries."""
        return cls(**{name: tables[name] for name in SCHEMAS})

    def tables(self) -> dict[str, DataFrame]:
        """Return the five tables by name."""
        return {name: getattr(self, name) for name in SCHEMAS}

    def members(
        self, dimension: Dimension, attributes: Collection[str] | None = None
    ) -> DataFrame:
        """Return a dimension table, optionally pruned to its key and any `attributes` it has."""
        table = getattr(self, dimension.name)
        if attributes is None:
            return table
        selected_cols = {dimension.key, *attributes}
        return table.select([name for name in table.columns if name in selected_cols])

    def join(
        self, *dimensions: Dimension, attributes: Collection[str] | None = None
    ) -> DataFrame:
        """Inner join the fact table to `dimensions`, adding their `attributes` (all by default)."""
        sales = self.resale
        columns = list(self.resale.columns)
        for dimension in sorted(dimensions, key=DIMENSIONS.index):
            members = self.members(dimension, attributes)
            sales = join_lookup(sales, members, [dimension.key], keys_from=self.resale)
            columns += [name for name in members.columns if name != dimension.key]
        return sales.select(columns)

    def denormalize(self) -> DataFrame:
        """Return one wide row per sale that matches all four dimensions."""
        return self.join(*DIMENSIONS)

    def union(self, other: "Star") -> "Star":
        """Union each table with the corresponding table of `other`."""
        other_tables = other.tables()
        return Star(
            **{
                name: df.unionByName(other_tables[name])
                for name, df in self.tables().items()
            }
        )

    def register_views(self) -> None:
        """Register the temp views `resale`, `location`, `flat`, `lease` and `time`."""
        for name, table in self.tables().items():
            table.createOrReplaceTempView(name)

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run Spark SQL over the five views, binding `parameters` to `:name` markers."""
        self.register_views()
        return self.resale.sparkSession.sql(statement, parameters)


def read_star(
    spark: SparkSession, root: str, file_format: str, suffix: str = ""
) -> Star:
    """Read a star from `root/resale`, `root/flat` and so on, appending `suffix` to each path."""

    def read(name: str) -> DataFrame:
        path = f"{root}/{name}{suffix}"
        if file_format != "parquet":
            return read_table(spark, path, file_format, SCHEMAS[name])
        # Read recursively, or Spark skips the initial build's files once loads add subdirectories.
        return conform_to_schema(
            spark.read.parquet(path, recursiveFileLookup=True), SCHEMAS[name]
        )

    return Star(**{name: read(name) for name in SCHEMAS})


def load_star(spark: SparkSession, data_dir: str) -> Star:
    """Load the star schema from a data directory."""
    return Star(
        **{
            name: load_table(spark, data_dir, stored_name)
            for name, stored_name in STORED_NAMES.items()
        }
    )

"""Publish item sales as a star schema with surrogate keys that are stable across runs.

Every key is written to an append-only registry before any table uses it. A key therefore always
identifies the same dimension member, even if a run is interrupted or the member is removed and
later reappears.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.concurrency import run_concurrently
from tillworks.operators import changes, entities, star
from tillworks.operators.cleaning import clean_items
from tillworks.operators.joins import null_safe_join, union_by_name
from tillworks.operators.quality import Finding, enforce
from tillworks.sources.schemas import LONG, schema_of
from tillworks.sources.tables import Tables
from tillworks.storage import files
from tillworks.storage.outputs import HIGH_COMPRESSION_CODEC, read_table, write_table
from tillworks.storage.partitioned import PartitionedTable, by_month
from tillworks.storage.scratch import materialize


@dataclass(frozen=True)
class Dimension:
    """A dimension table with natural key ``identity`` and surrogate key ``key``."""

    name: str
    key: str
    identity: tuple[str, ...]

    def publish(self, members: DataFrame, output_dir: str) -> DataFrame:
        """Overwrite the table with the members plus the unknown member row, and read it back."""
        spark = members.sparkSession
        members = materialize(members)
        registry_path = f"{output_dir}/_keys/{self.name}"
        schema = schema_of(members.select(*self.identity).schema, **{self.key: LONG})
        files.make_folder(spark, registry_path)
        new_keys = star.generate_surrogate_keys(
            members, read_table(spark, registry_path, schema), self.identity, self.key
        )
        if not new_keys.isEmpty():
            new_keys.write.mode("append").parquet(registry_path)

        keyed_members = null_safe_join(
            members, read_table(spark, registry_path, schema), self.identity
        )
        unknown_member = spark.range(1).select(
            F.lit(star.UNKNOWN_KEY).cast(LONG).alias(self.key)
        )
        return write_table(
            union_by_name([unknown_member, keyed_members]), f"{output_dir}/{self.name}"
        )


# Identify versions by valid_from, since a late-arriving update can shift version numbers.
CUSTOMER_DIMENSION = Dimension(
    "dim_customer", "customer_key", ("customer_id", "valid_from")
)
PRODUCT_DIMENSION = Dimension("dim_product", "product_key", ("product_id",))


def publish_mart(sources: Tables, output_dir: str) -> DataFrame:
    """Overwrite ``dim_customer``, ``dim_product`` and ``fact_sales``, and return them joined.

    If any fact does not match exactly one row in each dimension, `QualityGateError` is raised and
    the existing fact table is left unchanged.
    """

    def publish_product_dimension() -> tuple[DataFrame, DataFrame]:
        items = materialize(
            clean_items(sources.items).sortWithinPartitions("order_id"),
            HIGH_COMPRESSION_CODEC,
        )
        return items, PRODUCT_DIMENSION.publish(star.products(items), output_dir)

    history = changes.build_history(sources.customers, sources.customer_updates)
    (items, dim_product), dim_customer, orders = run_concurrently(
        sources.spark,
        publish_product_dimension,
        lambda: CUSTOMER_DIMENSION.publish(history, output_dir),
        lambda: materialize(
            entities.latest_orders(sources.orders), HIGH_COMPRESSION_CODEC
        ),
    )
    orders = star.with_customer_keys(orders, dim_customer)
    facts = star.sales_facts(items, orders, dim_product)
    table = PartitionedTable(
        sources.spark, f"{output_dir}/fact_sales", facts.schema, by_month()
    )
    facts = table.layout.scatter(facts)
    fact_count = facts.count()

    def check_foreign_key(dimension: DataFrame, key: str) -> Finding:
        unresolved_count = star.count_unresolved_facts(facts, dimension, key)
        return Finding(
            f"unresolved_{key}",
            fact_count,
            unresolved_count,
            "fail" if unresolved_count else "pass",
        )

    enforce(
        [
            check_foreign_key(dim_customer, CUSTOMER_DIMENSION.key),
            check_foreign_key(dim_product, PRODUCT_DIMENSION.key),
        ]
    )
    table.copy(facts)
    return star.denormalise_sales(table.rows(), dim_customer, dim_product)

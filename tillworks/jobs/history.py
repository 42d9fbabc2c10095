"""Maintain an SCD Type 2 history of each customer's country and tier at daily granularity.

The table also stores no-op updates, without a version number, because a late-arriving update for
an earlier date can turn one into a real change. `changes.history_of` filters them out.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import changes
from tillworks.operators.joins import union_by_name
from tillworks.storage.keyed import KeyedTable
from tillworks.storage.scratch import materialize


def get_history_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    path = f"{output_dir}/customer_history"
    return KeyedTable(
        spark, path, changes.CUSTOMER_STATES, "customer_id", ["valid_from"]
    )


def initialize_history(output_dir: str, customers: DataFrame) -> None:
    """Reset the history table to one open version per raw customer."""
    states = materialize(changes.starting_states(customers))
    get_history_table(customers.sparkSession, output_dir).start(states)


def merge_updates(output_dir: str, customer_updates: DataFrame) -> DataFrame:
    """Merge customer updates, which may arrive out of order, and return the full history.

    Only the states of affected customers are written.
    """
    table = get_history_table(customer_updates.sparkSession, output_dir)
    new_states = changes.reported_states(customer_updates)
    table.add(
        materialize(
            changes.number_versions(union_by_name([table.near(new_states), new_states]))
        )
    )
    return changes.history_of(table.rows())

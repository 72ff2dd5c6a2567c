"""Group source files that have overlapping keys and must therefore be reprocessed together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from ledgerlake.ledger import ENTITY_RULE, RAW_KEY, with_typed_fields
from ledgerlake.operators.graph import connected_components
from ledgerlake.operators.staging import checkpoint_rows, prepare_lookup


def find_file_groups(raw: DataFrame) -> DataFrame:
    """Return each source file with its group's first file by name, file count and row count.

    Two files are connected if they share a fully non-null key, compared as raw text, and each group is a
    connected component. Edges go to the first file containing the key rather than between every pair,
    so the edge count is linear in the number of files that share it.
    """
    file_keys = (
        with_typed_fields(raw)
        .filter(ENTITY_RULE.holds)
        .select(*RAW_KEY, "source_file")
        .dropna()
    )
    shared_keys = checkpoint_rows(
        file_keys.groupBy(*RAW_KEY)
        .agg(
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
            count("*").alias("n"),
        )
        .filter("first_file <> last_file")
    )
    # Most shared keys have only two rows, so their first and last files cover them without a join.
    frequent_keys = prepare_lookup(
        shared_keys.filter("n > 2").select(*RAW_KEY, "first_file")
    )
    extra_edges = file_keys.join(frequent_keys, RAW_KEY).select(
        "source_file", "first_file"
    )
    edges = shared_keys.select("last_file", "first_file").union(extra_edges)
    components = connected_components(edges).withColumnRenamed("node", "source_file")

    files = raw.groupBy("source_file").count().join(components, "source_file", "left")
    files = checkpoint_rows(
        files.withColumn("group_file", coalesce("root", "source_file"))
    )
    groups = files.groupBy("group_file").agg(
        count("*").alias("group_files"), F.sum("count").alias("group_rows")
    )
    return files.join(prepare_lookup(groups), "group_file").select(
        "source_file", *groups.columns
    )

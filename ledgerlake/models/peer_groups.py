"""Cluster entities by expense mix into peer groups whose indicators are comparable."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col

from ledgerlake.functions.accounts import code_starts_with, ratio, sum_where
from ledgerlake.operators.staging import checkpoint_rows

EXPENSE_GROUPS = ("41", "42", "43", "44", "45")

_ENTITIES_PER_TASK = 50_000


def expense_mix(
    balances: DataFrame, prefixes: Sequence[str] = EXPENSE_GROUPS
) -> DataFrame:
    """Compute each entity's ``share_<prefix>`` of its total absolute balance across ``prefixes`` and all periods."""
    abs_balance = F.abs("closing_balance")
    shares = (
        ratio(
            sum_where(code_starts_with(prefix), abs_balance), F.sum(abs_balance)
        ).alias(f"share_{prefix}")
        for prefix in prefixes
    )
    return (
        balances.filter(code_starts_with(*prefixes) & (abs_balance > 0))
        .groupBy("entity_id")
        .agg(*shares)
    )


def find_peer_groups(
    balances: DataFrame, k: int = 4, prefixes: Sequence[str] = EXPENSE_GROUPS
) -> DataFrame:
    """Return each entity's :func:`expense_mix` with a zero-based ``peer_group`` assigned by k-means."""
    mix = checkpoint_rows(expense_mix(balances, prefixes))
    share_cols = mix.columns[1:]
    centers = mix.select(*share_cols).distinct().take(k + 1)
    if len(centers) > k:
        # Initialization samples each partition in order, so partition and sort deterministically for reproducibility.
        ordered = mix.repartition(
            1 + mix.count() // _ENTITIES_PER_TASK, "entity_id"
        ).sortWithinPartitions("entity_id")
        features = ordered.select(array_to_vector(array(*share_cols)).alias("features"))
        model = KMeans(k=k, seed=0, initSteps=3, maxIter=300, tol=1e-3).fit(features)
        centers = [center.round(9).tolist() for center in model.clusterCenters()]
    return mix.withColumn("peer_group", _nearest_center(share_cols, sorted(centers)))


def _nearest_center(
    share_cols: Sequence[str], centers: Sequence[Sequence[float]]
) -> Column:
    distances = array(
        *(
            sum((col(name) - value) ** 2 for name, value in zip(share_cols, center))
            for center in centers
        )
    ).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")

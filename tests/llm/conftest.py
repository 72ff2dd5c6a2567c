import pytest


@pytest.fixture(autouse=True)
def small_batches(configure):
    """Lower the Arrow batch size so that small inputs span multiple batches, as large tables do."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)

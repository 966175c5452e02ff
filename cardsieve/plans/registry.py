"""Registry of the named queries available from the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardsieve.plans.evaluation import queries as evaluation
from cardsieve.plans.features import queries as features
from cardsieve.plans.ingest import queries as ingest
from cardsieve.plans.monitoring import queries as monitoring
from cardsieve.plans.quality import queries as quality
from cardsieve.plans.sampling import queries as sampling
from cardsieve.plans.streams import queries as streams
from cardsieve.plans.training import queries as training

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    features,
    sampling,
    training,
    evaluation,
    monitoring,
    quality,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and tuple(inspect.signature(function).parameters) == ("spark", "data_dir")
    }

"""SparkSession factory with defaults tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up checkpoints once no DataFrame references them. Needed for long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs build many similar plans. These settings reuse generated code across
    # iterations and avoid sending each column expression's call site to the JVM.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM doesn't JIT-compile methods above this bytecode size. For such stages, Spark falls
    # back from whole-stage codegen to per-operator codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` overrides defaults; ``spark-submit`` sets the rest."""
    builder = SparkSession.builder.appName("dryspell")
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()

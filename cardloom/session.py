"""SparkSession setup for the CLI. The library itself accepts any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site per expression costs seconds on tables of 200 columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply only when not set by the cluster or `spark-submit`.
SQL_DEFAULTS = {
    # The JVM does not JIT-compile larger methods, so their generated code would run interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set the master, memory and shared folder through `spark-submit`."""
    startup_conf = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=startup_conf).getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark

"""Football match data warehouse built as composable Spark DataFrame jobs.

Layers, from raw deliveries to published marts:

* ``touchline.sources``   - CSV landing, manifests, audits, seeds and raw tables.
* ``touchline.functions`` - column expressions shared by the jobs (casts, names, HTML).
* ``touchline.operators`` - pure ``DataFrame -> DataFrame`` models and checks.
* ``touchline.plans``     - jobs that read tables by path and compose operators.
* ``touchline.streaming`` - Structured Streaming variants of the event jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

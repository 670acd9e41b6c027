"""Sensor-telemetry classification and monitoring on Spark.

The package trains a standardized random-forest classifier on labelled
well readings, replays readings as JSON messages, scores a message topic
with Structured Streaming into a per-batch prediction log, and computes
the monitoring figures (accuracy, weighted F1, class counts, confusion
cells, recent rows, sensor series) as distributed DataFrame jobs.

Layout:

* ``functions``  column expressions (label codes, JSON messages, send times)
* ``sources``    table, topic and prediction-log readers and writers
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      ready-to-run jobs over a folder of input tables
* ``streaming``  streaming scoring, decoding and monitoring queries
"""

__version__ = "0.1.0"

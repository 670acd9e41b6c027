"""Ready-to-run jobs over a folder of input tables.

Each job takes a session and a folder holding the input tables as
``<name>.parquet`` (``training_readings``, ``replay_readings``,
``telemetry_messages``, ``prediction_files``) and returns a DataFrame.
Files a job makes (models, stream checkpoints, logs) go under the
session's shared checkpoint folder.
"""

"""The jobs: functions of (spark, data_dir) built from the operators."""

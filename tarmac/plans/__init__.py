"""The jobs: one function per report, load or model run, each taking (spark, source_dir)."""

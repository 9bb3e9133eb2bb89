"""End-to-end jobs. ``jobs`` composes operators into the batch jobs that read
and write the stored tables; ``runs`` exposes every job and report as a
function of (spark, tables_dir) over a folder of input Parquet tables."""

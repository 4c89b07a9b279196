"""Sources and sinks: raw CSV exports, staged Parquet tables, checkpoints and published layers."""

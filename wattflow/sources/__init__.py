"""Sources and sinks: stored API pages, CSV and Parquet stores."""

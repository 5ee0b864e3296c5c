"""Key, foreign key, check and default constraints for Parquet tables, enforced by set-based Spark jobs."""

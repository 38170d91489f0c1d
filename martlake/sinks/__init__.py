"""Writers: CSV and Parquet files, catalog tables and views, and database tables."""

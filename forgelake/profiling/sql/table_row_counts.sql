SELECT table_name, total_rows FROM bronze_profile

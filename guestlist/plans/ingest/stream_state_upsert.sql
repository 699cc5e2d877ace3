-- uses: upserted_records
SELECT * FROM upserted_records

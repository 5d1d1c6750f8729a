-- The timed fine-particle readings with a value of 0 or more.
-- uses: bronze_openaq
SELECT * FROM bronze_openaq WHERE parameter = 'pm25' AND reading_time IS NOT NULL AND value >= 0

-- uses: fine_particle_readings
SELECT location_id, reading_time, value, count(*) OVER last_day AS readings_24h,
    avg(value) OVER last_day AS mean_24h
FROM fine_particle_readings
WINDOW last_day AS (
    PARTITION BY location_id ORDER BY epoch_us(reading_time)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)

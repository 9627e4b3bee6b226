SELECT
    ride_no,
    md5('42:' || ride_no || ':trip')::UUID::VARCHAR AS trip_id,
    (1 + ('0x' || md5('42:' || ride_no || ':driver')[:8])::BIGINT % 100)::INTEGER AS driver_id,
    (100 + ('0x' || md5('42:' || ride_no || ':distance')[:8])::BIGINT % 4901) / 100 AS distance_km,
    (500 + ('0x' || md5('42:' || ride_no || ':fare')[:8])::BIGINT % 14501) / 100 AS fare_amount,
    strftime(TIMESTAMP '2024-01-01' + to_seconds(ride_no), '%Y-%m-%d %H:%M:%S') AS ride_timestamp
FROM (SELECT row_number() OVER () - 1 AS ride_no FROM rides)

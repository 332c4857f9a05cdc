-- uses: dim_station
select * from dim_station where abs(lat) <= 90 and abs(lng) <= 180 and 0 not in (lat, lng)

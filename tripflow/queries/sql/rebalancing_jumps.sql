-- uses: poll_steps
select * from poll_steps where abs(bike_change) >= 5

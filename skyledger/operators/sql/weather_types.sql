-- Code -1 stands for a missing code.
SELECT unnest(range(-1, 31)) AS weather_code,
       unnest([
           'Not available', 'Clear night', 'Sunny day', 'Partly cloudy (night)',
           'Partly cloudy (day)', 'Not used', 'Mist', 'Fog', 'Cloudy', 'Overcast',
           'Light rain shower (night)', 'Light rain shower (day)', 'Drizzle', 'Light rain',
           'Heavy rain shower (night)', 'Heavy rain shower (day)', 'Heavy rain',
           'Sleet shower (night)', 'Sleet shower (day)', 'Sleet',
           'Hail shower (night)', 'Hail shower (day)', 'Hail',
           'Light snow shower (night)', 'Light snow shower (day)', 'Light snow',
           'Heavy snow shower (night)', 'Heavy snow shower (day)', 'Heavy snow',
           'Thunder shower (night)', 'Thunder shower (day)', 'Thunder'
       ]) AS weather_type

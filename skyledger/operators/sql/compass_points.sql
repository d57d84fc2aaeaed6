SELECT unnest(range(17)) AS wind_direction,
       unnest(string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW N', ' '))
           AS wind_compass

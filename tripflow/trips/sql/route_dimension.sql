SELECT LocationID AS PULocationID, Borough AS pickup_borough,
    unnest((SELECT list({DOLocationID: LocationID, dropoff_borough: Borough}) FROM zones), recursive := true)
FROM zones

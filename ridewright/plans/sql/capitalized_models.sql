-- Vehicle models with the first letter upper case and the rest lower case.
SELECT ride_id, vehicle_model, upper(vehicle_model[1]) || lower(vehicle_model[2:]) AS model_capitalized
FROM ride_history

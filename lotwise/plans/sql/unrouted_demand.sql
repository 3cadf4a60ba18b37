-- Demand rows whose centre belongs to no stock region.
WITH demand AS ({billing_demand})
SELECT * FROM demand
WHERE NOT COALESCE(starts_with(fc, 'PNQ') OR starts_with(fc, 'BOM') OR starts_with(fc, 'BLR')
                   OR starts_with(fc, 'AMD') OR starts_with(fc, 'DEL'), false)

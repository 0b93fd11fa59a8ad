-- needs: expand_calendar
SELECT DISTINCT property_id, night AS holiday, o.day_offset::INT AS day_offset, (night + o.day_offset)::DATE AS night
FROM expand_calendar, (VALUES (0), (1)) o(day_offset)
WHERE kind = 'bank_holiday'

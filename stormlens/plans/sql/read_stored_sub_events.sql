-- Stored sub-event points as they are.
SELECT event, latitude, longitude, color FROM stored_sub_events

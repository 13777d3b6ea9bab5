-- Printable street address per worker.
WITH j AS (SELECT w.customer_id, a.* FROM worker w JOIN address a ON a.address_id = w.address_id),
s AS (SELECT *, NULLIF(trim(concat_ws(' ', street, street2)), '') AS sl FROM j)
SELECT customer_id, sl AS street_line,
       COALESCE(sl, '') || COALESCE(', ' || suburb, '') || COALESCE(', ' || state, '') || COALESCE(', ' || postcode, '') AS full
FROM s

-- Distinct heating values.
SELECT DISTINCT heat AS value FROM listings

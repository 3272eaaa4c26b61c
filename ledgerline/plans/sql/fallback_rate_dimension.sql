-- Fallback rates per EUR with their usability.
SELECT currency, rate / (SELECT rate FROM fallback_rates WHERE currency = 'EUR') AS rate, rate_date,
       rate / (SELECT rate FROM fallback_rates WHERE currency = 'EUR') > 0 AS usable
FROM fallback_rates

SELECT DISTINCT * FROM card_months

SELECT * FROM $balances WHERE finding <> 'balanced'

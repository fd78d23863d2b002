-- The days from each card's activation to its first purchases.
SELECT card_set, card_id, hist_first_buy, new_hist_first_buy FROM (${card_lifecycle})

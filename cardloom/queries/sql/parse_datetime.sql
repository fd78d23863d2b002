-- Each train card's activation text and date.
SELECT card_id, first_active_month, activated_on FROM (${activations}) WHERE card_set = 'train'

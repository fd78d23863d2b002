-- Purchases and amounts over both logs.
SELECT card_set, card_id, card_id_total, purchase_amount_total FROM (${card_lifecycle})

-- The authorized and the declined purchases of history.
SELECT if(authorized_flag = 'Y', 'authorized', 'declined') AS segment,
       * REPLACE ((authorized_flag = 'Y')::BIGINT AS authorized_flag)
FROM (${history})
WHERE authorized_flag IN ('Y', 'N')

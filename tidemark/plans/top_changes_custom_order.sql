-- Top-ranked changes per invoice by business time, then invoice date, then version.
SELECT * FROM bronze_feed
QUALIFY rank() OVER (PARTITION BY invoice_no
  ORDER BY Effective_TimeStamp DESC NULLS LAST, invoice_date DESC NULLS LAST, _commit_version DESC) = 1

-- Top-ranked change rows per invoice: business time then version, descending, ties kept.
SELECT * FROM bronze_feed
QUALIFY rank() OVER (PARTITION BY invoice_no
                     ORDER BY Effective_TimeStamp DESC NULLS LAST, _commit_version DESC) = 1

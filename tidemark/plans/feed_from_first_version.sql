-- Change rows from version 1 onward.
SELECT * FROM bronze_feed WHERE _commit_version >= 1

-- One genre document per genre with a change timestamp.
SELECT id, name FROM genre WHERE modified IS NOT NULL

WITH ${pseudo_labels}
SELECT * FROM pseudo

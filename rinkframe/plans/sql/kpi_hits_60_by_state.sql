SELECT * FROM hits_60

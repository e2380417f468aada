SELECT * FROM board

SELECT * FROM technicians

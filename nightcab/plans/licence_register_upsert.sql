-- One row per licence serial.
SELECT DISTINCT * FROM licences

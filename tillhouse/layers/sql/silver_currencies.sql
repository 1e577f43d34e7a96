SELECT * EXCLUDE written_code FROM cleaned_currencies

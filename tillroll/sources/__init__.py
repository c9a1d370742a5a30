"""Reading the invoice-line tables and loading raw export rows."""

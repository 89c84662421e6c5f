"""Network analysis of the filings: committee transfers, shared donors and entity resolution."""

"""Analytics reports on filers, fundraising, donors and spending."""

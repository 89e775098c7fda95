"""Reports on the audience, the portfolio, contacts, notices and interest caps."""

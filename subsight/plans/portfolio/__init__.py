"""Cross-sell detection based on a customer's full purchase history."""

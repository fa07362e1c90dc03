"""Models trained on the transaction history. Those used for later scoring are saved in the target."""

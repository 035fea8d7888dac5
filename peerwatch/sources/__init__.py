"""Reading inputs, writing outputs and fingerprinting the files behind them."""

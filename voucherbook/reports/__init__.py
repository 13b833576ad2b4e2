"""The twelve standard reports on sales, fulfilment, conversion and settlement quality."""

"""Creating and resetting the store, and loading funds and prices into it."""

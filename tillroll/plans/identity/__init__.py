"""Entity resolution jobs for products and companies."""

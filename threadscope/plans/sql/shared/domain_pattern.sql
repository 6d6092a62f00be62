'^(?:https?://)?(?:www\.)?((?:[\p{L}\p{N}_-]+\.)+[\p{L}\p{N}_]+)'

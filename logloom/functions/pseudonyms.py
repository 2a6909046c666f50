"""Keyed pseudonymization. A pseudonym depends only on the secret and the input, so no lookup table is needed."""

from hashlib import sha256

# The 96-bit prefix of IPv4-mapped IPv6 addresses.
_IPV4_MAPPED_PREFIX_BITS = "0" * 80 + "1" * 16


def hmac_sha256(secret: str, message: str) -> str:
    """Compute the HMAC-SHA256 (RFC 2104) of a string expression, as 64 hex digits."""
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    key = (sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in key).hex() for pad in (0x36, 0x5C)
    )
    return f"sha2(concat(X'{outer_key}', unhex(sha2(concat(X'{inner_key}', binary({message})), 256))), 256)"


def pseudonymize_login(secret: str, login: str) -> str:
    """Hash a login to 32 hex digits. Anonymous values (null, empty and ``-``) are left unchanged."""
    digest = hmac_sha256(secret, f"'login ' || {login}")
    return f"IF({login} IN ('', '-'), {login}, left({digest}, 32))"


def pseudonymize_address_bits(secret: str, bits: str) -> str:
    """Apply prefix-preserving pseudonymization to an address's 32- or 128-digit bit string.

    Each bit is XORed with a keyed function of the preceding bits (Xu et al., 2002). One digest of the
    preceding bytes covers a whole byte: the digest's bits are the nodes of that byte's binary prefix tree.
    IPv4-mapped addresses keep their prefix; any other address receives it with probability 2**-96.
    """
    digest = hmac_sha256(
        secret, f"concat('address ', length({bits}), ' ', left({bits}, done))"
    )
    byte = f"int(conv(substr({bits}, done + 1, 8), 2, 10))"
    byte_steps = f"transform(sequence(0, length({bits}) - 8, 8), done -> struct(done, {byte} AS byte, {digest} AS tree))"

    def mask_bit(position: int) -> str:
        node_index = f"shiftright(256 + step.byte, {position + 1})"
        nibble = (
            f"int(conv(substr(step.tree, shiftright({node_index}, 2) + 1, 1), 16, 10))"
        )
        return f"shiftleft(int(bit_get({nibble}, {node_index} & 3)), {position})"

    xor_mask = f"IF(step.done < 96 AND startswith({bits}, '{_IPV4_MAPPED_PREFIX_BITS}'), 0, {' | '.join(map(mask_bit, range(8)))})"
    return f"array_join(transform({byte_steps}, step -> lpad(bin(step.byte ^ {xor_mask}), 8, '0')), '')"

"""Wire layouts of the attestation program: instructions, accounts, events.

An :class:`InstructionLayout` names an instruction, gives its discriminator
(the leading payload bytes), the names of its accounts by position and the
Borsh fields that follow the discriminator. Layouts are plain data: the
generic decoder in :mod:`attestlake.operators.decode` works for any program
given its layouts.
"""

from __future__ import annotations

from dataclasses import dataclass

from attestlake.functions.borsh import Layout

# Address of the Solana Attestation Service program on mainnet.
SAS_PROGRAM_ID = "22zoJMtdu4tQc2PzL74ZUT7FrwgB1Udec8DdW4yw4BdG"


@dataclass(frozen=True)
class InstructionLayout:
    name: str
    discriminator: bytes
    accounts: tuple[str, ...]
    args: Layout = ()

    def position(self, account: str) -> int:
        """Zero-based position of a named account."""
        try:
            return self.accounts.index(account)
        except ValueError:
            raise KeyError(f"{self.name} has no account named {account!r}") from None


# The twelve instructions of the attestation program: name, one-byte
# discriminator, accounts in position order, then the argument fields.
SAS_INSTRUCTIONS: tuple[InstructionLayout, ...] = (
    InstructionLayout(
        "createCredential", bytes.fromhex("00"),
        ("payer", "credential", "authority", "systemProgram"),
        (("name", "string"), ("signers", "vec<address>")),
    ),
    InstructionLayout(
        "createSchema", bytes.fromhex("01"),
        ("payer", "authority", "credential", "schema", "systemProgram"),
        (("name", "string"), ("description", "string"), ("layout", "bytes"), ("field_names", "vec<string>")),
    ),
    InstructionLayout(
        "changeSchemaStatus", bytes.fromhex("02"),
        ("authority", "credential", "schema"),
        (("is_paused", "bool"),),
    ),
    InstructionLayout(
        "changeAuthorizedSigners", bytes.fromhex("03"),
        ("payer", "authority", "credential", "systemProgram"),
        (("signers", "vec<address>"),),
    ),
    InstructionLayout(
        "changeSchemaDescription", bytes.fromhex("04"),
        ("payer", "authority", "credential", "schema", "systemProgram"),
        (("description", "string"),),
    ),
    InstructionLayout(
        "changeSchemaVersion", bytes.fromhex("05"),
        ("payer", "authority", "credential", "existingSchema", "newSchema", "systemProgram"),
        (("layout", "bytes"), ("field_names", "vec<string>")),
    ),
    InstructionLayout(
        "createAttestation", bytes.fromhex("06"),
        ("payer", "authority", "credential", "schema", "attestation", "systemProgram"),
        (("nonce", "address"), ("data", "bytes"), ("expiry", "i64")),
    ),
    InstructionLayout(
        "closeAttestation", bytes.fromhex("07"),
        ("payer", "authority", "credential", "attestation", "eventAuthority", "systemProgram",
         "attestationProgram"),
    ),
    InstructionLayout(
        "tokenizeSchema", bytes.fromhex("09"),
        ("payer", "authority", "credential", "schema", "mint", "sasPda", "systemProgram", "tokenProgram"),
        (("max_size", "u64"),),
    ),
    InstructionLayout(
        "createTokenizedAttestation", bytes.fromhex("0a"),
        ("payer", "authority", "credential", "schema", "attestation", "systemProgram", "schemaMint",
         "attestationMint", "sasPda", "recipientTokenAccount", "recipient", "tokenProgram",
         "associatedTokenProgram"),
        (("nonce", "address"), ("data", "bytes"), ("expiry", "i64"), ("name", "string"), ("uri", "string"),
         ("symbol", "string"), ("mint_account_space", "u16")),
    ),
    InstructionLayout(
        "closeTokenizedAttestation", bytes.fromhex("0b"),
        ("payer", "authority", "credential", "attestation", "eventAuthority", "systemProgram",
         "attestationProgram", "attestationMint", "sasPda", "attestationTokenAccount", "tokenProgram"),
    ),
    InstructionLayout(
        "emitEvent", bytes.fromhex("e4"),
        ("eventAuthority",),
    ),
)

SAS_BY_NAME = {layout.name: layout for layout in SAS_INSTRUCTIONS}

# Account bodies (no discriminator) as read from the chain.
CREDENTIAL_ACCOUNT: Layout = (
    ("authority", "address"),
    ("name", "bytes"),
    ("authorized_signers", "vec<address>"),
)
SCHEMA_ACCOUNT: Layout = (
    ("credential", "address"),
    ("name", "bytes"),
    ("description", "bytes"),
    ("layout", "bytes"),
    ("field_names", "bytes"),
    ("is_paused", "bool"),
    ("version", "u8"),
)
ATTESTATION_ACCOUNT: Layout = (
    ("nonce", "address"),
    ("credential", "address"),
    ("schema", "address"),
    ("data", "bytes"),
    ("signer", "address"),
    ("expiry", "i64"),
    ("token_account", "address"),
)

# Event emitted when an attestation is closed, logged as hex program data.
CLOSE_ATTESTATION_EVENT: Layout = (
    ("discriminator", "u8"),
    ("schema", "address"),
    ("attestation_data", "bytes"),
)


LAYOUT_TABLE_SCHEMA = (
    "name string, discriminator string, accounts array<string>, "
    "fields array<struct<name: string, type: string>>"
)


def layouts_table(spark, layouts=SAS_INSTRUCTIONS):
    """A layouts table (one row per instruction: name, discriminator as hex,
    account names by position, argument fields) for the given layouts."""
    rows = [
        (l.name, l.discriminator.hex(), list(l.accounts), [{"name": n, "type": t} for n, t in l.args])
        for l in layouts
    ]
    return spark.createDataFrame(rows, LAYOUT_TABLE_SCHEMA)


def layouts_from_table(table) -> tuple[InstructionLayout, ...]:
    """Read a caller-supplied layouts table into layouts.

    The table is configuration, not data: it has a row per instruction of the
    program, and defines the decoder and the result's columns.
    """
    rows = table.select("name", "discriminator", "accounts", "fields").collect()
    out = []
    for row in rows:
        out.append(
            InstructionLayout(
                row["name"],
                bytes.fromhex(row["discriminator"]),
                tuple(row["accounts"] or ()),
                tuple((f["name"], f["type"]) for f in (row["fields"] or ())),
            )
        )
    return tuple(out)
